-- Reference result of the meter_phase_check query.
with seen_ as (
    select node, upper(trim(l1)) as ph, count(*) as n
    from meter_readings where lv = 1 and upper(trim(l1)) in ('A', 'B', 'C')
    group by 1, 2
),
per as (
    select m.meter_id, m.phases,
           concat(max(case when ph = 'A' then 'A' else '' end), max(case when ph = 'B' then 'B' else '' end),
                  max(case when ph = 'C' then 'C' else '' end)) as seen,
           sum(case when coalesce(instr(m.phases, s.ph) > 0, false) then 0 else s.n end) as rows_off
    from meters m join seen_ s on s.node = m.meter_id
    group by m.meter_id, m.phases
)
select meter_id, phases, seen, rows_off from per
where exists (select 1 from seen_ s where s.node = per.meter_id and not coalesce(instr(per.phases, s.ph) > 0, false))
