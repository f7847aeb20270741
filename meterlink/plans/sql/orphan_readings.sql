-- Reference result of the orphan_readings query.
select node, count(*) as rows, min(data_time) as first_time, max(data_time) as last_time
from meter_readings r
where lv = 1 and not exists (select 1 from meters m where m.meter_id = r.node)
group by node
