SELECT DISTINCT src, dst, rel, interactions FROM contacts
