-- Reference result of the area_corr_summary query.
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
meters_in as (select distinct area_id, node from pts),
pairs as (
    select a.area_id, a.node as node_x, b.node as node_y
    from meters_in a join meters_in b on a.area_id = b.area_id and a.node < b.node
),
stats as (
    select x.area_id, x.node as node_x, y.node as node_y, count(*) as n,
           case when count(*) >= 2 and var_pop(x.u) > 0 and var_pop(y.u) > 0 then greatest(-1.0, least(1.0, covar_pop(x.u, y.u) / sqrt(var_pop(x.u) * var_pop(y.u)))) end as corr
    from pts x join pts y
      on x.area_id = y.area_id and x.l1 = y.l1 and x.data_time = y.data_time and x.node < y.node
    group by 1, 2, 3
),
upper_t as (
    select p.area_id, p.node_x, p.node_y, coalesce(s.n, 0) as n, s.corr
    from pairs p left join stats s using (area_id, node_x, node_y)
),
per_area as (select area_id, count(distinct node) as n_meters from pts group by area_id)
select a.area_id, a.n_meters, cast(a.n_meters * (a.n_meters - 1) / 2 as bigint) as n_pairs,
       coalesce(count(u.corr), 0) as n_defined, min(u.corr) as min_corr, avg(u.corr) as mean_corr, max(u.corr) as max_corr
from per_area a left join upper_t u using (area_id)
group by a.area_id, a.n_meters
