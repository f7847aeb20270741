-- Reference result of the stream_area_voltage_windows query.
with rows_ as (
    select distinct r.lv, r.node, upper(trim(r.l1)) as l1, r.data_time, r.u, r.ir, r.ix, r.received_at
    from meter_readings r
    where r.lv = 1 and upper(trim(r.l1)) in ('A', 'B', 'C')
      and r.u is not null and not isnan(r.u) and r.u > 0 and r.u < 1000
      and not (epoch_us(r.received_at) - epoch_us(r.data_time) > 48 * 3600000000)
)
select m.area_id, r.l1, make_timestamptz(epoch_us(r.data_time) // 3600000000 * 3600000000) as window_start,
       count(*) as n, avg(r.u) as mean_u
from rows_ r join meters m on r.node = m.meter_id
where m.area_id is not null
group by 1, 2, 3
