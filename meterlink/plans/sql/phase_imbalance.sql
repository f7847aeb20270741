-- Reference result of the phase_imbalance query.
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
),
per as (
    select area_id, make_timestamptz(epoch_us(data_time) // 3600000000 * 3600000000) as hour,
           coalesce(sum(ir) filter (where l1 = 'A'), 0.0) as i_a,
           coalesce(sum(ir) filter (where l1 = 'B'), 0.0) as i_b,
           coalesce(sum(ir) filter (where l1 = 'C'), 0.0) as i_c
    from ac where ir is not null and not isnan(ir)
    group by 1, 2
)
select area_id, hour, i_a, i_b, i_c,
       case when (i_a + i_b + i_c) / 3.0 <> 0
            then (greatest(i_a, i_b, i_c) - least(i_a, i_b, i_c)) / ((i_a + i_b + i_c) / 3.0) end as imbalance
from per
