"""Car insurance claims: loading, encoding mixed features, three baseline models and their reports."""
