SELECT src, dst FROM contacts WHERE rel = 'friend' AND src <> dst
UNION
SELECT dst, src FROM contacts WHERE rel = 'friend' AND src <> dst
