WITH outcome AS (
  SELECT request, max(CASE WHEN lower(trim(event_type)) = 'click' THEN 1 ELSE 0 END) AS clicked
  FROM user_actions WHERE lower(trim(event_type)) IN ('view', 'click') GROUP BY request),
logged AS (SELECT DISTINCT l.request, l.experiments, o.clicked FROM request_log l JOIN outcome o USING (request)
           WHERE l.dt BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'),
tagged AS (SELECT DISTINCT request, clicked, trim(e) AS experiment
           FROM (SELECT request, clicked, unnest(string_split(experiments, ',')) AS e FROM logged) WHERE trim(e) <> ''),
counted AS (SELECT experiment, count(*) AS r, sum(clicked) AS c FROM tagged GROUP BY experiment),
total AS (SELECT count(*) AS tr, sum(clicked) AS tc FROM logged),
rates AS (SELECT *, c / r AS rate, tr - r AS o_r, tc - c AS o_c, (tc - c) / nullif(tr - r, 0) AS o_rate, tc / tr AS p
          FROM counted, total)
SELECT experiment, r, c::BIGINT, rate, o_r, o_c::BIGINT, o_rate, rate / nullif(o_rate, 0) - 1,
       (rate - o_rate) / nullif(sqrt(p * (1 - p) * (1 / r + 1 / nullif(o_r, 0))), 0)
FROM rates
