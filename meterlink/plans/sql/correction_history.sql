-- Reference result of the correction_history query.
with rows_ as (
    select distinct node, upper(trim(l1)) as l1, data_time, u, ir, ix, received_at
    from meter_readings where lv = 1
),
corrected as (
    select node, l1, data_time from (select distinct node, l1, data_time, u, ir, ix from rows_)
    group by node, l1, data_time having count(*) > 1
),
versions as (
    select r.*, cast(row_number() over (partition by r.node, r.l1, r.data_time
                 order by r.received_at, r.u nulls first, r.ir nulls first, r.ix nulls first) as integer) as version,
           count(*) over (partition by r.node, r.l1, r.data_time) as last_
    from rows_ r semi join corrected c
      on r.node = c.node and r.l1 is not distinct from c.l1 and r.data_time = c.data_time
)
select node, l1, data_time, version, u, ir, ix, received_at, version = last_ as is_current from versions
