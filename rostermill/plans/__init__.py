"""Jobs composed from the operators: staging, migration, reports, audits and maintenance."""
