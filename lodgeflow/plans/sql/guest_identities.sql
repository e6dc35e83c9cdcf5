-- Guests that are the same person, by comparing every guest with every other.
WITH RECURSIVE people AS (
    SELECT customer_num, birth_date, nullif(lower(trim(first_name)), '') AS f, nullif(lower(trim(last_name)), '') AS l,
           nullif(lower(trim(citizen_id)), '') AS c, nullif(lower(trim(email)), '') AS e,
           list_filter(list_transform(passports, lambda p: nullif(lower(trim(p.passport_number)), '')), lambda x: x IS NOT NULL) AS p
    FROM guests
), links AS (
    SELECT a.customer_num AS a, b.customer_num AS b FROM people a JOIN people b ON a.c = b.c OR a.e = b.e OR list_has_any(a.p, b.p)
        OR (a.birth_date = b.birth_date AND levenshtein(a.f, b.f) <= 1 AND levenshtein(a.l, b.l) <= 1)
), reached AS (
    SELECT customer_num AS a, customer_num AS b FROM guests
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), persons AS (
    SELECT a AS customer_num, min(b) AS person_num FROM reached GROUP BY a
)
SELECT customer_num, person_num, count(*) OVER (PARTITION BY person_num) AS registrations FROM persons
