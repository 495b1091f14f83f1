"""Mobile-money payment jobs: ingestion, training sets, fraud model training and evaluation."""
