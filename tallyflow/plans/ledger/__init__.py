"""Jobs that process the CDC topics: decoding, turnover events, the ledger replica and audits."""
