-- Reference result of the meters_without_readings query.
select meter_id, area_id, meter_code from meters m
where not exists (select 1 from meter_readings r where r.lv = 1 and r.node = m.meter_id)
