-- Uncorrected Cramer's V for every pair of categorical roster columns.
(WITH r AS (SELECT gender AS a, house AS b FROM characters WHERE gender IS NOT NULL AND house IS NOT NULL),
  o AS (SELECT a, b, count(*) AS o FROM r GROUP BY a, b),
  ra AS (SELECT a, count(*) AS ra FROM r GROUP BY a),
  cb AS (SELECT b, count(*) AS cb FROM r GROUP BY b),
  n AS (SELECT count(*) AS n, count(DISTINCT a) AS rr, count(DISTINCT b) AS cc FROM r),
  grid AS (SELECT ra.a, cb.b, ra.ra, cb.cb FROM ra CROSS JOIN cb),
  chi AS (SELECT sum(power(coalesce(o.o, 0) - grid.ra * grid.cb / n.n, 2) / (grid.ra * grid.cb / n.n)) AS chi2
          FROM grid LEFT JOIN o USING (a, b) CROSS JOIN n)
  SELECT 'gender' AS column_a, 'house' AS column_b, n.n::BIGINT AS n,
         CASE WHEN n.n > 0 AND least(n.rr, n.cc) > 1 THEN sqrt(chi.chi2 / (n.n * (least(n.rr, n.cc) - 1))) END AS cramers_v
  FROM n CROSS JOIN chi)
UNION ALL
(WITH r AS (SELECT gender AS a, species AS b FROM characters WHERE gender IS NOT NULL AND species IS NOT NULL),
  o AS (SELECT a, b, count(*) AS o FROM r GROUP BY a, b),
  ra AS (SELECT a, count(*) AS ra FROM r GROUP BY a),
  cb AS (SELECT b, count(*) AS cb FROM r GROUP BY b),
  n AS (SELECT count(*) AS n, count(DISTINCT a) AS rr, count(DISTINCT b) AS cc FROM r),
  grid AS (SELECT ra.a, cb.b, ra.ra, cb.cb FROM ra CROSS JOIN cb),
  chi AS (SELECT sum(power(coalesce(o.o, 0) - grid.ra * grid.cb / n.n, 2) / (grid.ra * grid.cb / n.n)) AS chi2
          FROM grid LEFT JOIN o USING (a, b) CROSS JOIN n)
  SELECT 'gender' AS column_a, 'species' AS column_b, n.n::BIGINT AS n,
         CASE WHEN n.n > 0 AND least(n.rr, n.cc) > 1 THEN sqrt(chi.chi2 / (n.n * (least(n.rr, n.cc) - 1))) END AS cramers_v
  FROM n CROSS JOIN chi)
UNION ALL
(WITH r AS (SELECT gender AS a, blood_status AS b FROM characters WHERE gender IS NOT NULL AND blood_status IS NOT NULL),
  o AS (SELECT a, b, count(*) AS o FROM r GROUP BY a, b),
  ra AS (SELECT a, count(*) AS ra FROM r GROUP BY a),
  cb AS (SELECT b, count(*) AS cb FROM r GROUP BY b),
  n AS (SELECT count(*) AS n, count(DISTINCT a) AS rr, count(DISTINCT b) AS cc FROM r),
  grid AS (SELECT ra.a, cb.b, ra.ra, cb.cb FROM ra CROSS JOIN cb),
  chi AS (SELECT sum(power(coalesce(o.o, 0) - grid.ra * grid.cb / n.n, 2) / (grid.ra * grid.cb / n.n)) AS chi2
          FROM grid LEFT JOIN o USING (a, b) CROSS JOIN n)
  SELECT 'gender' AS column_a, 'blood_status' AS column_b, n.n::BIGINT AS n,
         CASE WHEN n.n > 0 AND least(n.rr, n.cc) > 1 THEN sqrt(chi.chi2 / (n.n * (least(n.rr, n.cc) - 1))) END AS cramers_v
  FROM n CROSS JOIN chi)
UNION ALL
(WITH r AS (SELECT gender AS a, hair_colour AS b FROM characters WHERE gender IS NOT NULL AND hair_colour IS NOT NULL),
  o AS (SELECT a, b, count(*) AS o FROM r GROUP BY a, b),
  ra AS (SELECT a, count(*) AS ra FROM r GROUP BY a),
  cb AS (SELECT b, count(*) AS cb FROM r GROUP BY b),
  n AS (SELECT count(*) AS n, count(DISTINCT a) AS rr, count(DISTINCT b) AS cc FROM r),
  grid AS (SELECT ra.a, cb.b, ra.ra, cb.cb FROM ra CROSS JOIN cb),
  chi AS (SELECT sum(power(coalesce(o.o, 0) - grid.ra * grid.cb / n.n, 2) / (grid.ra * grid.cb / n.n)) AS chi2
          FROM grid LEFT JOIN o USING (a, b) CROSS JOIN n)
  SELECT 'gender' AS column_a, 'hair_colour' AS column_b, n.n::BIGINT AS n,
         CASE WHEN n.n > 0 AND least(n.rr, n.cc) > 1 THEN sqrt(chi.chi2 / (n.n * (least(n.rr, n.cc) - 1))) END AS cramers_v
  FROM n CROSS JOIN chi)
UNION ALL
(WITH r AS (SELECT gender AS a, eye_colour AS b FROM characters WHERE gender IS NOT NULL AND eye_colour IS NOT NULL),
  o AS (SELECT a, b, count(*) AS o FROM r GROUP BY a, b),
  ra AS (SELECT a, count(*) AS ra FROM r GROUP BY a),
  cb AS (SELECT b, count(*) AS cb FROM r GROUP BY b),
  n AS (SELECT count(*) AS n, count(DISTINCT a) AS rr, count(DISTINCT b) AS cc FROM r),
  grid AS (SELECT ra.a, cb.b, ra.ra, cb.cb FROM ra CROSS JOIN cb),
  chi AS (SELECT sum(power(coalesce(o.o, 0) - grid.ra * grid.cb / n.n, 2) / (grid.ra * grid.cb / n.n)) AS chi2
          FROM grid LEFT JOIN o USING (a, b) CROSS JOIN n)
  SELECT 'gender' AS column_a, 'eye_colour' AS column_b, n.n::BIGINT AS n,
         CASE WHEN n.n > 0 AND least(n.rr, n.cc) > 1 THEN sqrt(chi.chi2 / (n.n * (least(n.rr, n.cc) - 1))) END AS cramers_v
  FROM n CROSS JOIN chi)
UNION ALL
(WITH r AS (SELECT house AS a, species AS b FROM characters WHERE house IS NOT NULL AND species IS NOT NULL),
  o AS (SELECT a, b, count(*) AS o FROM r GROUP BY a, b),
  ra AS (SELECT a, count(*) AS ra FROM r GROUP BY a),
  cb AS (SELECT b, count(*) AS cb FROM r GROUP BY b),
  n AS (SELECT count(*) AS n, count(DISTINCT a) AS rr, count(DISTINCT b) AS cc FROM r),
  grid AS (SELECT ra.a, cb.b, ra.ra, cb.cb FROM ra CROSS JOIN cb),
  chi AS (SELECT sum(power(coalesce(o.o, 0) - grid.ra * grid.cb / n.n, 2) / (grid.ra * grid.cb / n.n)) AS chi2
          FROM grid LEFT JOIN o USING (a, b) CROSS JOIN n)
  SELECT 'house' AS column_a, 'species' AS column_b, n.n::BIGINT AS n,
         CASE WHEN n.n > 0 AND least(n.rr, n.cc) > 1 THEN sqrt(chi.chi2 / (n.n * (least(n.rr, n.cc) - 1))) END AS cramers_v
  FROM n CROSS JOIN chi)
UNION ALL
(WITH r AS (SELECT house AS a, blood_status AS b FROM characters WHERE house IS NOT NULL AND blood_status IS NOT NULL),
  o AS (SELECT a, b, count(*) AS o FROM r GROUP BY a, b),
  ra AS (SELECT a, count(*) AS ra FROM r GROUP BY a),
  cb AS (SELECT b, count(*) AS cb FROM r GROUP BY b),
  n AS (SELECT count(*) AS n, count(DISTINCT a) AS rr, count(DISTINCT b) AS cc FROM r),
  grid AS (SELECT ra.a, cb.b, ra.ra, cb.cb FROM ra CROSS JOIN cb),
  chi AS (SELECT sum(power(coalesce(o.o, 0) - grid.ra * grid.cb / n.n, 2) / (grid.ra * grid.cb / n.n)) AS chi2
          FROM grid LEFT JOIN o USING (a, b) CROSS JOIN n)
  SELECT 'house' AS column_a, 'blood_status' AS column_b, n.n::BIGINT AS n,
         CASE WHEN n.n > 0 AND least(n.rr, n.cc) > 1 THEN sqrt(chi.chi2 / (n.n * (least(n.rr, n.cc) - 1))) END AS cramers_v
  FROM n CROSS JOIN chi)
UNION ALL
(WITH r AS (SELECT house AS a, hair_colour AS b FROM characters WHERE house IS NOT NULL AND hair_colour IS NOT NULL),
  o AS (SELECT a, b, count(*) AS o FROM r GROUP BY a, b),
  ra AS (SELECT a, count(*) AS ra FROM r GROUP BY a),
  cb AS (SELECT b, count(*) AS cb FROM r GROUP BY b),
  n AS (SELECT count(*) AS n, count(DISTINCT a) AS rr, count(DISTINCT b) AS cc FROM r),
  grid AS (SELECT ra.a, cb.b, ra.ra, cb.cb FROM ra CROSS JOIN cb),
  chi AS (SELECT sum(power(coalesce(o.o, 0) - grid.ra * grid.cb / n.n, 2) / (grid.ra * grid.cb / n.n)) AS chi2
          FROM grid LEFT JOIN o USING (a, b) CROSS JOIN n)
  SELECT 'house' AS column_a, 'hair_colour' AS column_b, n.n::BIGINT AS n,
         CASE WHEN n.n > 0 AND least(n.rr, n.cc) > 1 THEN sqrt(chi.chi2 / (n.n * (least(n.rr, n.cc) - 1))) END AS cramers_v
  FROM n CROSS JOIN chi)
UNION ALL
(WITH r AS (SELECT house AS a, eye_colour AS b FROM characters WHERE house IS NOT NULL AND eye_colour IS NOT NULL),
  o AS (SELECT a, b, count(*) AS o FROM r GROUP BY a, b),
  ra AS (SELECT a, count(*) AS ra FROM r GROUP BY a),
  cb AS (SELECT b, count(*) AS cb FROM r GROUP BY b),
  n AS (SELECT count(*) AS n, count(DISTINCT a) AS rr, count(DISTINCT b) AS cc FROM r),
  grid AS (SELECT ra.a, cb.b, ra.ra, cb.cb FROM ra CROSS JOIN cb),
  chi AS (SELECT sum(power(coalesce(o.o, 0) - grid.ra * grid.cb / n.n, 2) / (grid.ra * grid.cb / n.n)) AS chi2
          FROM grid LEFT JOIN o USING (a, b) CROSS JOIN n)
  SELECT 'house' AS column_a, 'eye_colour' AS column_b, n.n::BIGINT AS n,
         CASE WHEN n.n > 0 AND least(n.rr, n.cc) > 1 THEN sqrt(chi.chi2 / (n.n * (least(n.rr, n.cc) - 1))) END AS cramers_v
  FROM n CROSS JOIN chi)
UNION ALL
(WITH r AS (SELECT species AS a, blood_status AS b FROM characters WHERE species IS NOT NULL AND blood_status IS NOT NULL),
  o AS (SELECT a, b, count(*) AS o FROM r GROUP BY a, b),
  ra AS (SELECT a, count(*) AS ra FROM r GROUP BY a),
  cb AS (SELECT b, count(*) AS cb FROM r GROUP BY b),
  n AS (SELECT count(*) AS n, count(DISTINCT a) AS rr, count(DISTINCT b) AS cc FROM r),
  grid AS (SELECT ra.a, cb.b, ra.ra, cb.cb FROM ra CROSS JOIN cb),
  chi AS (SELECT sum(power(coalesce(o.o, 0) - grid.ra * grid.cb / n.n, 2) / (grid.ra * grid.cb / n.n)) AS chi2
          FROM grid LEFT JOIN o USING (a, b) CROSS JOIN n)
  SELECT 'species' AS column_a, 'blood_status' AS column_b, n.n::BIGINT AS n,
         CASE WHEN n.n > 0 AND least(n.rr, n.cc) > 1 THEN sqrt(chi.chi2 / (n.n * (least(n.rr, n.cc) - 1))) END AS cramers_v
  FROM n CROSS JOIN chi)
UNION ALL
(WITH r AS (SELECT species AS a, hair_colour AS b FROM characters WHERE species IS NOT NULL AND hair_colour IS NOT NULL),
  o AS (SELECT a, b, count(*) AS o FROM r GROUP BY a, b),
  ra AS (SELECT a, count(*) AS ra FROM r GROUP BY a),
  cb AS (SELECT b, count(*) AS cb FROM r GROUP BY b),
  n AS (SELECT count(*) AS n, count(DISTINCT a) AS rr, count(DISTINCT b) AS cc FROM r),
  grid AS (SELECT ra.a, cb.b, ra.ra, cb.cb FROM ra CROSS JOIN cb),
  chi AS (SELECT sum(power(coalesce(o.o, 0) - grid.ra * grid.cb / n.n, 2) / (grid.ra * grid.cb / n.n)) AS chi2
          FROM grid LEFT JOIN o USING (a, b) CROSS JOIN n)
  SELECT 'species' AS column_a, 'hair_colour' AS column_b, n.n::BIGINT AS n,
         CASE WHEN n.n > 0 AND least(n.rr, n.cc) > 1 THEN sqrt(chi.chi2 / (n.n * (least(n.rr, n.cc) - 1))) END AS cramers_v
  FROM n CROSS JOIN chi)
UNION ALL
(WITH r AS (SELECT species AS a, eye_colour AS b FROM characters WHERE species IS NOT NULL AND eye_colour IS NOT NULL),
  o AS (SELECT a, b, count(*) AS o FROM r GROUP BY a, b),
  ra AS (SELECT a, count(*) AS ra FROM r GROUP BY a),
  cb AS (SELECT b, count(*) AS cb FROM r GROUP BY b),
  n AS (SELECT count(*) AS n, count(DISTINCT a) AS rr, count(DISTINCT b) AS cc FROM r),
  grid AS (SELECT ra.a, cb.b, ra.ra, cb.cb FROM ra CROSS JOIN cb),
  chi AS (SELECT sum(power(coalesce(o.o, 0) - grid.ra * grid.cb / n.n, 2) / (grid.ra * grid.cb / n.n)) AS chi2
          FROM grid LEFT JOIN o USING (a, b) CROSS JOIN n)
  SELECT 'species' AS column_a, 'eye_colour' AS column_b, n.n::BIGINT AS n,
         CASE WHEN n.n > 0 AND least(n.rr, n.cc) > 1 THEN sqrt(chi.chi2 / (n.n * (least(n.rr, n.cc) - 1))) END AS cramers_v
  FROM n CROSS JOIN chi)
UNION ALL
(WITH r AS (SELECT blood_status AS a, hair_colour AS b FROM characters WHERE blood_status IS NOT NULL AND hair_colour IS NOT NULL),
  o AS (SELECT a, b, count(*) AS o FROM r GROUP BY a, b),
  ra AS (SELECT a, count(*) AS ra FROM r GROUP BY a),
  cb AS (SELECT b, count(*) AS cb FROM r GROUP BY b),
  n AS (SELECT count(*) AS n, count(DISTINCT a) AS rr, count(DISTINCT b) AS cc FROM r),
  grid AS (SELECT ra.a, cb.b, ra.ra, cb.cb FROM ra CROSS JOIN cb),
  chi AS (SELECT sum(power(coalesce(o.o, 0) - grid.ra * grid.cb / n.n, 2) / (grid.ra * grid.cb / n.n)) AS chi2
          FROM grid LEFT JOIN o USING (a, b) CROSS JOIN n)
  SELECT 'blood_status' AS column_a, 'hair_colour' AS column_b, n.n::BIGINT AS n,
         CASE WHEN n.n > 0 AND least(n.rr, n.cc) > 1 THEN sqrt(chi.chi2 / (n.n * (least(n.rr, n.cc) - 1))) END AS cramers_v
  FROM n CROSS JOIN chi)
UNION ALL
(WITH r AS (SELECT blood_status AS a, eye_colour AS b FROM characters WHERE blood_status IS NOT NULL AND eye_colour IS NOT NULL),
  o AS (SELECT a, b, count(*) AS o FROM r GROUP BY a, b),
  ra AS (SELECT a, count(*) AS ra FROM r GROUP BY a),
  cb AS (SELECT b, count(*) AS cb FROM r GROUP BY b),
  n AS (SELECT count(*) AS n, count(DISTINCT a) AS rr, count(DISTINCT b) AS cc FROM r),
  grid AS (SELECT ra.a, cb.b, ra.ra, cb.cb FROM ra CROSS JOIN cb),
  chi AS (SELECT sum(power(coalesce(o.o, 0) - grid.ra * grid.cb / n.n, 2) / (grid.ra * grid.cb / n.n)) AS chi2
          FROM grid LEFT JOIN o USING (a, b) CROSS JOIN n)
  SELECT 'blood_status' AS column_a, 'eye_colour' AS column_b, n.n::BIGINT AS n,
         CASE WHEN n.n > 0 AND least(n.rr, n.cc) > 1 THEN sqrt(chi.chi2 / (n.n * (least(n.rr, n.cc) - 1))) END AS cramers_v
  FROM n CROSS JOIN chi)
UNION ALL
(WITH r AS (SELECT hair_colour AS a, eye_colour AS b FROM characters WHERE hair_colour IS NOT NULL AND eye_colour IS NOT NULL),
  o AS (SELECT a, b, count(*) AS o FROM r GROUP BY a, b),
  ra AS (SELECT a, count(*) AS ra FROM r GROUP BY a),
  cb AS (SELECT b, count(*) AS cb FROM r GROUP BY b),
  n AS (SELECT count(*) AS n, count(DISTINCT a) AS rr, count(DISTINCT b) AS cc FROM r),
  grid AS (SELECT ra.a, cb.b, ra.ra, cb.cb FROM ra CROSS JOIN cb),
  chi AS (SELECT sum(power(coalesce(o.o, 0) - grid.ra * grid.cb / n.n, 2) / (grid.ra * grid.cb / n.n)) AS chi2
          FROM grid LEFT JOIN o USING (a, b) CROSS JOIN n)
  SELECT 'hair_colour' AS column_a, 'eye_colour' AS column_b, n.n::BIGINT AS n,
         CASE WHEN n.n > 0 AND least(n.rr, n.cc) > 1 THEN sqrt(chi.chi2 / (n.n * (least(n.rr, n.cc) - 1))) END AS cramers_v
  FROM n CROSS JOIN chi)
