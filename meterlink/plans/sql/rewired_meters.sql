-- Every midnight as a split: the squared errors of a straight line before and after it.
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
points as (
    select x.node, x.l1, x.hour, any_value(x.u) as v, avg(y.u) as w
    from placed x join placed y on x.area_id = y.area_id and x.l1 = y.l1 and x.hour = y.hour and x.node <> y.node
    group by all
),
splits as (
    select distinct node, l1, cast(hour as date) + 1 as day from points
),
sides as (
    select s.node, s.l1, s.day, p.hour < s.day as before, count(*) as n,
           case when max(w) - min(w) > 1e-9 then regr_syy(v, w) - regr_sxy(v, w) ** 2 / regr_sxx(v, w) else var_pop(v) * count(*) end as error,
           case when count(*) >= 2 and max(v) - min(v) > 1e-9 and max(w) - min(w) > 1e-9 then covar_pop(v, w) / sqrt(var_pop(v) * var_pop(w)) end as corr
    from splits s join points p using (node, l1) group by all
),
whole as (
    select node, l1, case when max(w) - min(w) > 1e-9 then regr_syy(v, w) - regr_sxy(v, w) ** 2 / regr_sxx(v, w) else var_pop(v) * count(*) end as error
    from points group by all
),
gains as (
    select b.node, b.l1, b.day, 1 - (b.error + a.error) / t.error as gain, b.corr as corr_before, a.corr as corr_after
    from sides b join sides a using (node, l1, day) join whole t using (node, l1)
    where b.before and not a.before and b.n >= 24 and a.n >= 24 and t.error > 1e-9
    qualify row_number() over (partition by b.node, b.l1 order by round(gain, 12) desc, b.day) = 1
)
select w.node, w.l1, cast(g.day as date) as changed_on, g.gain, g.corr_before, g.corr_after
from whole w left join gains g using (node, l1)
