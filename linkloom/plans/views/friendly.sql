SELECT src, dst FROM contacts WHERE src IS NOT NULL AND dst IS NOT NULL AND rel = 'friend'
