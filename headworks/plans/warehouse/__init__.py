"""ETL from raw data to the star schema: ingestion, cleaning, feature engineering, archiving and corrections."""
