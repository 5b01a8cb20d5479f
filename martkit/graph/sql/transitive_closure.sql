WITH RECURSIVE chains(ancestor_id, descendant_id) AS (
    SELECT invited_by, account_id FROM accounts WHERE invited_by IS NOT NULL
    UNION
    SELECT ancestor_id, account_id FROM chains JOIN accounts ON invited_by = descendant_id
)
SELECT * FROM chains
