-- Reference result of the ingest_reading_csv query.
with rows_ as (select distinct file_name, line_no, line from reading_csv_lines),
nobom as (select *, regexp_replace(line, '^' || chr(65279), '') as t from rows_),
first_ as (
    select file_name, min(line_no) as line_no from nobom where trim(t) <> '' group by file_name
),
hdr as (
    select n.file_name, list_transform(string_split(upper(trim(n.t)), ','), lambda x: trim(x)) as h
    from nobom n join first_ f using (file_name, line_no)
),
data as (
    select n.file_name, n.line_no, n.line, string_split(n.line, ',') as f, h.h
    from nobom n join hdr h using (file_name)
    where trim(n.t) <> ''
      and list_sort(list_transform(string_split(upper(trim(n.t)), ','), lambda x: trim(x)))
          <> ['DATA_TIME', 'IR', 'IX', 'L1', 'LV', 'NODE', 'U']
),
fields as (
    select file_name, line_no, line, len(f) as nf, trim(f[len(f)]) as last_f,
           trim(f[list_position(h, 'LV')]) as lv, trim(f[list_position(h, 'NODE')]) as node,
           trim(f[list_position(h, 'L1')]) as l1, trim(f[list_position(h, 'DATA_TIME')]) as dt,
           trim(f[list_position(h, 'U')]) as u, trim(f[list_position(h, 'IR')]) as ir,
           trim(f[list_position(h, 'IX')]) as ix
    from data
),
parsed as (
    select *,
        case
            when regexp_full_match(dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') then try_strptime(dt, '%Y-%m-%d %H:%M:%S')
            when regexp_full_match(dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') then try_strptime(dt, '%Y-%m-%dT%H:%M:%S')
            when regexp_full_match(dt, '\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{2}') then try_strptime(dt, '%Y/%m/%d %H:%M')
        end as ts,
        (nf = 7 or (nf = 8 and last_f = '')) as count_ok,
        coalesce(regexp_full_match(lv, '[+-]?\d+') and try_cast(lv as integer) is not null
            and regexp_full_match(node, '[+-]?\d+') and try_cast(node as bigint) is not null
            and regexp_full_match(ir, '[+-]?(\d+(\.\d*)?|\.\d+)')
            and regexp_full_match(ix, '[+-]?(\d+(\.\d*)?|\.\d+)')
            and (regexp_full_match(u, '[+-]?(\d+(\.\d*)?|\.\d+)') or u = '' or u = 'NaN'), false) as numbers_ok,
        coalesce(upper(l1) in ('A', 'B', 'C'), false) as phase_ok
    from fields
),
checked as (
    select *, case when not count_ok then 'field_count' when not numbers_ok then 'bad_number'
                   when not phase_ok then 'bad_phase' when ts is null then 'bad_time' end as reason
    from parsed
)
select file_name, line_no, cast(lv as integer) as lv, cast(node as bigint) as node, upper(l1) as l1,
       timezone('UTC', ts) as data_time,
       case when u = '' or u = 'NaN' then null else cast(u as double) end as u,
       cast(ir as double) as ir, cast(ix as double) as ix
from checked where reason is null
