-- Reference result of the aligned_pair query.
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
),
shared as (
    select x.area_id, x.node as node_x, y.node as node_y, count(*) as n,
           case when max(x.u) > min(x.u) and max(y.u) > min(y.u) then covar_pop(x.u, y.u) / sqrt(var_pop(x.u) * var_pop(y.u)) end as corr
    from pts x join pts y on x.area_id = y.area_id and x.l1 = y.l1 and x.data_time = y.data_time and x.node < y.node
    group by all
),
pair as (
    select node_x, node_y from shared where n >= 2 and corr is not null
    order by area_id, corr desc, node_x, node_y limit 1
)
select x.l1, x.data_time, x.u as u1, y.u as u2
from cur x join cur y on x.l1 = y.l1 and x.data_time = y.data_time
where x.node = (select node_x from pair) and y.node = (select node_y from pair)
