-- Dips of single meters, joined where they have more than a minute in common.
with clean as (
    select node, upper(trim(l1)) as l1, data_time, u,
           row_number() over (
               partition by node, upper(trim(l1)), data_time
               order by received_at desc, u desc nulls last, ir desc nulls last, ix desc nulls last) as rn
    from meter_readings
    where lv = 1 and upper(trim(l1)) in ('A', 'B', 'C') and u is not null and not isnan(u) and u > 0 and u < 1000
),
shares as (
    select m.area_id, c.node, c.l1, c.data_time, c.u / avg(c.u) over (partition by c.node, c.l1) as share,
           lead(c.data_time) over (partition by c.node, c.l1 order by c.data_time) as next_time
    from clean c join meters m on c.node = m.meter_id
    where rn = 1 and m.area_id is not null
),
runs as (
    select *, row_number() over (partition by node, l1 order by data_time)
              - row_number() over (partition by node, l1, share < 0.985 order by data_time) as run
    from shares
),
dips as (
    select area_id, node, l1, min(data_time) as started, max(coalesce(next_time, data_time)) as ended, min(share) as lowest
    from runs where share < 0.985 group by area_id, node, l1, run
),
long as (
    select * from dips where ended - started > interval 60 seconds
),
opened as (
    select *, coalesce(max(ended) over (partition by area_id, l1 order by started, node rows between unbounded preceding and 1 preceding)
                       - started > interval 60 seconds, false) as joins
    from long
),
sets as (
    select *, count(*) filter (where not joins) over (partition by area_id, l1 order by started, node rows unbounded preceding) as s
    from opened
)
select area_id, l1, min(started) as started_at, max(ended) as ended_at, count(distinct node) as n_meters, min(lowest) as lowest
from sets group by area_id, l1, s having count(distinct node) >= 2
