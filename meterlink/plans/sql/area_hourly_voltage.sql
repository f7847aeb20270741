-- Reference result of the area_hourly_voltage query.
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
),
ac as (
    select m.area_id, c.* from clean c join meters m on c.node = m.meter_id where m.area_id is not null
)
select area_id, l1, make_timestamptz(epoch_us(data_time) // 3600000000 * 3600000000) as hour, count(distinct node) as n_meters, count(*) as n,
       avg(u) as mean_u, min(u) as min_u, max(u) as max_u
from ac group by 1, 2, 3
