-- Reference result of the readings_stream_ingest query.
select distinct lv, node, upper(trim(l1)) as l1, data_time, u, ir, ix, received_at
from meter_readings
where not (epoch_us(received_at) - epoch_us(data_time) > 48 * 3600000000)
