-- Every missing hour from the neighbour with the highest correlation that has a voltage then.
with clean as (
    select node, upper(trim(l1)) as l1, data_time, u,
           row_number() over (
               partition by node, upper(trim(l1)), data_time
               order by received_at desc, u desc nulls last, ir desc nulls last, ix desc nulls last) as rn
    from meter_readings
    where lv = 1 and upper(trim(l1)) in ('A', 'B', 'C') and u is not null and not isnan(u) and u > 0 and u < 1000
),
hourly as (
    select node, l1, date_trunc('hour', data_time) as hour, avg(u) as u from clean where rn = 1 group by all
),
placed as (
    select h.*, m.area_id from hourly h join meters m on h.node = m.meter_id where m.area_id is not null
),
span as (
    select unnest(generate_series(min(hour), max(hour), interval 1 hour)) as hour from hourly
),
missing as (
    select p.area_id, p.node, p.l1, s.hour
    from (select distinct area_id, node, l1 from placed) p cross join span s
    anti join placed h on h.node = p.node and h.l1 = p.l1 and h.hour = s.hour
),
lines as (
    select x.node, x.l1, y.node as donor, covar_pop(x.u, y.u) / sqrt(var_pop(x.u) * var_pop(y.u)) as corr,
           covar_pop(x.u, y.u) / var_pop(y.u) as b, avg(x.u) as mx, avg(y.u) as my
    from placed x join placed y on x.area_id = y.area_id and x.l1 = y.l1 and x.hour = y.hour and x.node <> y.node
    group by all
    having count(*) >= 24 and max(x.u) - min(x.u) > 1e-9 and max(y.u) - min(y.u) > 1e-9
),
best as (
    select m.node, m.l1, m.hour, l.donor, l.corr, l.mx + l.b * (d.u - l.my) as u
    from missing m join placed d on d.area_id = m.area_id and d.l1 = m.l1 and d.hour = m.hour
    join lines l on l.node = m.node and l.l1 = m.l1 and l.donor = d.node
    qualify row_number() over (partition by m.node, m.l1, m.hour order by round(l.corr, 12) desc, l.donor) = 1
)
select m.node, m.l1, m.hour, b.donor, b.corr, b.u from missing m left join best b using (node, l1, hour)
