-- Every meter against the mean voltage of every area's other meters.
with clean as (
    select node, upper(trim(l1)) as l1, data_time, u, ir, ix,
           row_number() over (
               partition by node, upper(trim(l1)), data_time
               order by received_at desc, u desc nulls last, ir desc nulls last, ix desc nulls last) as rn
    from meter_readings
    where lv = 1 and upper(trim(l1)) in ('A', 'B', 'C') and u is not null and not isnan(u) and u > 0 and u < 1000
),
hourly as (
    select node, l1, date_trunc('hour', data_time) as hour, avg(u) as u
    from clean where rn = 1 group by all
),
registered as (
    select h.*, m.area_id from hourly h join meters m on h.node = m.meter_id
),
every as (
    select x.node, x.area_id, y.area_id as other, x.l1, x.hour, any_value(x.u) as u, avg(y.u) as w
    from registered x join registered y on x.l1 = y.l1 and x.hour = y.hour and x.node <> y.node
    where y.area_id in (select area_id from areas)
    group by all
),
followed as (
    select node, area_id, other, case when count(*) >= 2 and max(u) - min(u) > 1e-9 and max(w) - min(w) > 1e-9 then covar_pop(u, w) / sqrt(var_pop(u) * var_pop(w)) end as corr
    from every group by all
),
best as (
    select node, other, corr from followed where corr is not null
    qualify row_number() over (partition by node order by round(corr, 12) desc, other) = 1
)
select r.node, r.area_id, f.corr as own_corr, b.other as best_area_id, b.corr as best_corr
from (select distinct node, area_id from registered) r
left join followed f on f.node = r.node and f.other = r.area_id
left join best b on b.node = r.node
