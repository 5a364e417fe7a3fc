SELECT * FROM ledger_replica_merge
