period_lengths(period, days) AS (VALUES ('day', 1), ('week', 7), ('month', 30), ('year', 365)),
plan_limits AS (
  -- Longest gap a plan allows between renewals: its cycle and 30 days, or 60 days if the period is unknown.
  SELECT plan.id, if(length.days IS NULL, 60, plan.term * length.days + 30) AS limit_days
  FROM pricings plan LEFT JOIN period_lengths length ON length.period = plan.period
),
