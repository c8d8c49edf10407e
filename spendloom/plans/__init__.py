"""Models of the ledger: staging, categorisation, fact, marts, analytics, tests, publishing."""
