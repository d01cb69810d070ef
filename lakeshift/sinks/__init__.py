"""Writers: Parquet, CSV and JSON datasets, partition replacement and catalog registration."""
