"""Writers: the versioned warehouse, table layouts and CSV exports."""
