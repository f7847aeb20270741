-- Reference result of the node_series query.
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
)
select l1, data_time, u, ir, ix from cur where node = 1000001
