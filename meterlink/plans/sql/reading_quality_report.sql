-- Reference result of the reading_quality_report query.
with base as (
    select node, count(*) as rows,
           count(*) filter (where u is null) as null_u,
           count(*) filter (where isnan(u)) as nan_u,
           count(*) filter (where l1 is null or upper(trim(l1)) not in ('A', 'B', 'C')) as bad_phase,
           count(*) filter (where u is not null and not isnan(u) and not (u > 0 and u < 1000)) as out_of_range_u,
           count(*) filter (where epoch_us(received_at) - epoch_us(data_time) > 48 * 3600000000) as late_rows,
           count(*) filter (where lv <> 1) as other_level
    from meter_readings group by node
),
dist as (select node, count(*) as d from (select distinct * from meter_readings) group by node),
corr_ as (
    select node, count(*) as corrected_keys from (
        select node, upper(trim(l1)) as l1, data_time
        from (select distinct node, upper(trim(l1)) as l1, data_time, u, ir, ix from meter_readings)
        group by 1, 2, 3 having count(*) > 1)
    group by node
)
select b.node, b.rows, b.rows - d.d as exact_repeats, coalesce(c.corrected_keys, 0) as corrected_keys,
       b.null_u, b.nan_u, b.bad_phase, b.out_of_range_u, b.late_rows, b.other_level
from base b join dist d using (node) left join corr_ c using (node)
