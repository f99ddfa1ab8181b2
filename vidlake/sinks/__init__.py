"""Writers: dated landing CSV, staged tables, quarantine tables and single-file export."""
