-- Highest hourly load of each transformer from the summed power of its meters.
with clean as (
    select node, upper(trim(l1)) as l1, data_time, u, ir, ix,
           row_number() over (
               partition by node, upper(trim(l1)), data_time
               order by received_at desc, u desc nulls last, ir desc nulls last, ix desc nulls last) as rn
    from meter_readings
    where lv = 1 and upper(trim(l1)) in ('A', 'B', 'C') and u is not null and not isnan(u) and u > 0 and u < 1000
),
hourly as (
    select node, l1, date_trunc('hour', data_time) as hour, avg(u) as u, avg(ir) as ir, avg(ix) as ix
    from clean where rn = 1 and not isnan(ir) and not isnan(ix) group by all
),
load as (
    select m.area_id, h.hour, sqrt(sum(u * ir) ** 2 + sum(u * ix) ** 2) / 1000 as kva
    from hourly h join meters m on h.node = m.meter_id join areas a on m.area_id = a.area_id
    group by all
),
peak as (
    select area_id, kva, hour from load qualify row_number() over (partition by area_id order by kva desc, hour) = 1
)
select p.area_id, p.kva as peak_kva, p.hour as peak_hour, p.kva / nullif(a.transformer_kva, 0) as load_share,
       case when a.transformer_kva is not null then (select count(*) from load l where l.area_id = p.area_id and l.kva > a.transformer_kva) end as hours_over
from peak p join areas a on p.area_id = a.area_id
