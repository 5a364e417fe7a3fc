SELECT location_code, day, sales::DOUBLE AS net_sales,
       if(day_no >= 27, avg(sales) OVER (PARTITION BY location_code ORDER BY day ROWS 27 PRECEDING), NULL)
           AS mean_28_days,
       (sum(sales) OVER (PARTITION BY location_code, year(day) ORDER BY day))::DOUBLE AS year_to_date
FROM daily_location_sales
