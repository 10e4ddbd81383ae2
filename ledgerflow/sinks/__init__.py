"""Writers: database tables, published CSV folders, idempotent appends and Parquet archives."""
