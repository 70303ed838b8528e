WITH RECURSIVE actors AS (SELECT * FROM {{film_credits}} WHERE credit_role = 'starring'),
partners AS (
    SELECT DISTINCT one.person, other.person AS partner
    FROM actors AS one JOIN actors AS other USING (imdb_id)
    WHERE one.person != other.person
), people AS (
    SELECT person, count(*) AS n_partners, count(*) OVER () AS n_people FROM partners GROUP BY person
), scores(step, person, score) AS (
    SELECT 0, person, 1::DOUBLE / n_people FROM people
    UNION ALL
    SELECT step + 1, partner, 0.15::DOUBLE / n_people + 0.85 * sum(score / n_partners)
    FROM scores JOIN people USING (person) JOIN partners USING (person)
    WHERE step < 10
    GROUP BY step, partner, n_people
)
SELECT person, n_partners, score FROM scores JOIN people USING (person) WHERE step = 10
