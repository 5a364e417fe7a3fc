WITH vendors AS (
    SELECT year, item_category_code_from_item, vendor_no, round(sum(purchases), 2) AS spend
    FROM stored_rows
    WHERE transaction_type IN ('PURCHASE', 'PURCHASE_RETURN') AND vendor_no IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, spend::DOUBLE / sum(spend) OVER (PARTITION BY year, item_category_code_from_item) AS share
    FROM vendors
    WHERE spend > 0
)
SELECT year, item_category_code_from_item, count(*) AS vendor_count, sum(spend)::DOUBLE AS total_spend,
       first(vendor_no ORDER BY spend DESC, vendor_no) AS top_vendor_no, max(share) AS top_share,
       sum(share * share) AS concentration
FROM shares
GROUP BY ALL
