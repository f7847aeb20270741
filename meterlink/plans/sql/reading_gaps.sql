-- Reference result of the reading_gaps query.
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
hours as (select distinct node, l1, epoch_us(data_time) // 3600000000 as h from clean),
bounds as (select min(h) as lo, max(h) as hi from hours),
gaps as (select *, h - lag(h) over (partition by node, l1 order by h) - 1 as gap from hours),
per as (select node, l1, count(*) as seen, min(h) as first_h, max(h) as last_h, max(gap) as inner_gap from gaps group by 1, 2)
select node, l1, b.hi - b.lo + 1 as hours_expected, seen as hours_seen, b.hi - b.lo + 1 - seen as hours_missing,
       greatest(coalesce(inner_gap, 0), first_h - b.lo, b.hi - last_h) as longest_gap
from per, bounds b
