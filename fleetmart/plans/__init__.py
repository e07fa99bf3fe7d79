"""The airline model: measures, warehouse builders, business rules, reports,
analytics and the ETL phases, each a composition of DataFrame operations."""
