"""Writers for report outputs: real CSV, JSON lines and Parquet, and the
legacy text layouts."""
