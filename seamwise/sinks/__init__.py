"""Writers for tables and documents, and their corresponding readers."""
