SELECT DISTINCT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL
