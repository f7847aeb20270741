-- Reference result of the column_corr query.
select count(*) as n, case when count(*) >= 2 and var_pop(u) > 0 and var_pop(ir) > 0 then greatest(-1.0, least(1.0, covar_pop(u, ir) / sqrt(var_pop(u) * var_pop(ir)))) end as corr
from meter_readings
where lv = 1 and u is not null and not isnan(u) and ir is not null and not isnan(ir)
