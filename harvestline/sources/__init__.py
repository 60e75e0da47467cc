"""Sources and sinks: Parquet tables, logger files, workbook cells,
versioned publication and CSV import files."""
