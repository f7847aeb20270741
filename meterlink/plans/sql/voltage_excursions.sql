-- Reference result of the voltage_excursions query.
with kept as (
    select node, upper(trim(l1)) as l1, data_time, u, ir, ix, received_at
    from meter_readings
    where lv = 1 and upper(trim(l1)) in ('A', 'B', 'C')
      and u is not null and not isnan(u) and u > 0 and u < 1000
),
clean as (
    select node, l1, data_time, u, ir, ix, received_at from (
        select *, row_number() over (
            partition by node, l1, data_time
            order by received_at desc, u desc nulls last, ir desc nulls last, ix desc nulls last) as rn
        from kept)
    where rn = 1
)
select m.meter_id, m.rated_voltage, count(*) as n,
       count(*) filter (where c.u < 0.9 * m.rated_voltage) as n_low,
       count(*) filter (where c.u > 1.1 * m.rated_voltage) as n_high,
       (count(*) filter (where c.u < 0.9 * m.rated_voltage) + count(*) filter (where c.u > 1.1 * m.rated_voltage)) / count(*) as share_out
from clean c join meters m on c.node = m.meter_id
where m.rated_voltage is not null
group by 1, 2
