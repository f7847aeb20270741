-- Reference result of the area_reporting_coverage query.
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
expected_pts as (
    select distinct meter_id, area_id, unnest(string_split(phases, '')) as l1
    from meters where area_id is not null
),
expected as (select area_id, count(*) as expected from expected_pts where l1 <> '' group by area_id),
on_hour as (select node as meter_id, l1, data_time as hour from clean where epoch_us(data_time) % 3600000000 = 0),
hours as (select distinct hour from on_hour),
reported as (
    select e.area_id, o.hour, count(distinct (o.meter_id, o.l1)) as reported
    from on_hour o join expected_pts e on o.meter_id = e.meter_id and o.l1 = e.l1
    group by 1, 2
)
select e.area_id, h.hour, e.expected, coalesce(r.reported, 0) as reported,
       coalesce(r.reported, 0) / e.expected as coverage
from expected e cross join hours h left join reported r on r.area_id = e.area_id and r.hour = h.hour
