-- Reference result of the late_readings query.
select distinct lv, node, upper(trim(l1)) as l1, data_time, u, ir, ix, received_at,
       (epoch_us(received_at) - epoch_us(data_time)) / 3600000000.0 as delay_hours
from meter_readings
where epoch_us(received_at) - epoch_us(data_time) > 48 * 3600000000
