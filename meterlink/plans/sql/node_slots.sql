-- Reference result of the node_slots query.
with usable as (
    select node, upper(trim(l1)) as l1, data_time, u, ir, ix, received_at
    from meter_readings
    where lv = 1 and upper(trim(l1)) in ('A', 'B', 'C') and u is not null and not isnan(u)
),
cur as (
    select node, l1, data_time, u, ir, ix from (
        select *, row_number() over (
            partition by node, l1, data_time
            order by received_at desc, u desc nulls last, ir desc nulls last, ix desc nulls last) as rn
        from usable)
    where rn = 1
),
pts as (
    select m.area_id, c.node, c.l1, c.data_time, c.u, c.ir, c.ix
    from cur c join meters m on c.node = m.meter_id
    where m.area_id is not null
)
select area_id, node, cast(row_number() over (partition by area_id order by node) - 1 as integer) as slot
from (select distinct area_id, node from pts)
