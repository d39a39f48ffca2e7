"""End-to-end jobs: from the export folder to stored tables, marts and reports."""
