-- Reference result of the predicate_fraction query.
select count(*) as n_rows,
       count(*) filter (where u is not null and not isnan(u) and u < 207.0) as n_match,
       case when count(*) > 0 then (count(*) filter (where u is not null and not isnan(u) and u < 207.0)) / count(*) end as fraction
from meter_readings where lv = 1
