WITH RECURSIVE contacts (customer_id, kind, contact) AS (
    SELECT customer_id, 'email',
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM customers WHERE trim(email, ' ') != ''
    UNION ALL
    SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g')
    FROM customers WHERE regexp_matches(phone, '[1-9]')
), links AS (
    SELECT a.customer_id AS here, b.customer_id AS there FROM contacts a JOIN contacts b USING (kind, contact)
), reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT customer_id, there FROM reach JOIN links ON here = reached
)
SELECT customer_id, min(reached) AS person_id, count(*) AS accounts FROM reach GROUP BY ALL
