-- Reference result of the head_end_hourly query.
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
select l1, make_timestamptz(epoch_us(data_time) // 3600000000 * 3600000000) as hour, count(*) as n, avg(u) as mean_u,
       avg(ir) filter (where ir is not null and not isnan(ir)) as mean_ir,
       avg(ix) filter (where ix is not null and not isnan(ix)) as mean_ix
from clean where node = 1000001 group by 1, 2
