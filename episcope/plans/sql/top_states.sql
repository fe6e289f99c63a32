WITH {panel},
t AS (SELECT disease, state, CAST(SUM(confirmed) AS BIGINT) AS total_confirmed
      FROM panel GROUP BY disease, state),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY disease ORDER BY total_confirmed DESC,
                                                     state) AS INTEGER) AS rank
      FROM t)
SELECT disease, rank, state, total_confirmed FROM r WHERE rank <= 10
