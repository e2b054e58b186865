-- Distinct non-null list names, page headings excluded.
SELECT DISTINCT name FROM chain_names
WHERE name IS NOT NULL AND name NOT IN ('major chains', 'see also', 'references', 'chain')
