-- Each reported phase against the mean voltage of the area's other meters on every phase.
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
placed as (
    select h.*, m.area_id from hourly h join meters m on h.node = m.meter_id where m.area_id is not null
),
every as (
    select x.area_id, x.node, x.l1, y.l1 as p, x.hour, any_value(x.u) as u, avg(y.u) as w
    from placed x join placed y on x.area_id = y.area_id and x.hour = y.hour and x.node <> y.node
    group by all
),
followed as (
    select area_id, node, l1, p, case when count(*) >= 2 and max(u) - min(u) > 1e-9 and max(w) - min(w) > 1e-9 then covar_pop(u, w) / sqrt(var_pop(u) * var_pop(w)) end as corr
    from every group by all
),
best as (
    select node, l1, p, corr from followed where corr is not null
    qualify row_number() over (partition by node, l1 order by corr desc, p) = 1
)
select r.area_id, r.node, r.l1, f.corr as own_corr, b.p as best_phase, b.corr as best_corr
from (select distinct area_id, node, l1 from placed) r
left join followed f on f.node = r.node and f.l1 = r.l1 and f.p = r.l1
left join best b on b.node = r.node and b.l1 = r.l1
