-- Reference result of the area_meter_counts query.
with per_meter as (
    select node, count(*) as n from meter_readings where lv = 1 group by node
)
select a.area_id, a.area_code, a.area_name,
       count(m.meter_id) as registered, count(p.n) as reporting, coalesce(sum(p.n), 0) as rows
from areas a left join meters m on m.area_id = a.area_id left join per_meter p on p.node = m.meter_id
group by a.area_id, a.area_code, a.area_name
