-- Shared common table expressions: the whole store report stated in plain SQL
-- (DuckDB dialect) over the raw tables, as an independent statement of what the
-- Spark jobs compute. Each query file continues this WITH list.
arrivals_named AS (
  SELECT ef.*,
         regexp_extract(path, '([^/]*)$', 1) AS file_name,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS parent_dir
  FROM export_files ef
),
arrivals_kind AS (
  SELECT a.*,
         CASE WHEN parent_dir = '/landing' OR regexp_extract(parent_dir, '([^/]*)$', 1) = '' THEN NULL
              ELSE regexp_extract(parent_dir, '([^/]*)$', 1) END AS store,
         CASE WHEN regexp_full_match(file_name, '스마트스토어_주문조회_[0-9]{4}-[0-9]{2}-[0-9]{2}\.xlsx') THEN 'order'
              WHEN regexp_full_match(file_name, '상품성과_[0-9]{4}-[0-9]{2}-[0-9]{2}.*\.xlsx') THEN 'performance' END AS kind
  FROM arrivals_named a
),
arrivals_dated AS (
  SELECT a.*,
         CASE WHEN kind = 'order' THEN TRY_CAST(regexp_extract(file_name, '^스마트스토어_주문조회_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)
              WHEN kind = 'performance' THEN TRY_CAST(regexp_extract(file_name, '^상품성과_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) END AS report_date
  FROM arrivals_kind a
),
arrivals AS (
  SELECT a.*,
         CASE WHEN NOT lower(file_name) LIKE '%.xlsx' THEN 'not_xlsx'
              WHEN file_name LIKE '~%' THEN 'lock_file'
              WHEN size_bytes > 104857600 THEN 'too_large'
              WHEN store IS NULL THEN 'no_store'
              WHEN kind IS NULL THEN 'unknown_name'
              WHEN report_date IS NULL THEN 'bad_date' END AS reason
  FROM arrivals_dated a
),
files_with_rows AS (SELECT DISTINCT file_id FROM order_lines),
files AS (
  SELECT a.*, a.reason IS NULL AS accepted,
         CASE WHEN a.reason IS NULL AND a.kind = 'order' THEN
           CASE WHEN a.headers IS NULL THEN 'unreadable'
                WHEN NOT (list_contains(a.headers, '상품번호') OR list_contains(a.headers, '상품ID')) THEN 'no_id_column'
                WHEN r.file_id IS NULL THEN 'empty' END END AS reject_reason,
         list_filter(['상품번호', '상품ID'], lambda h: list_contains(a.headers, h))[1] AS id_header,
         list_filter(['수량', '결제수량', '주문수량', '상품수량', '결제상품수량'], lambda h: list_contains(a.headers, h))[1] AS qty_header,
         list_filter(['클레임상태', '상태', '주문상태', '처리상태', '배송상태', '주문처리상태', '결제상태'], lambda h: list_contains(a.headers, h))[1] AS status_header,
         list_contains(a.headers, '상품명') AS has_name,
         list_contains(a.headers, '옵션정보') AS has_option,
         list_contains(a.headers, '상품주문번호') AS has_line_no
  FROM arrivals a LEFT JOIN files_with_rows r ON r.file_id = a.file_id
),
usable_files AS (
  SELECT * FROM files WHERE accepted AND kind = 'order' AND reject_reason IS NULL
),
pairing AS (
  SELECT o.store, o.report_date, o.order_file_id,
         greatest(o.first_order_at, p.first_perf_at) AS ready_at, o.order_arrivals
  FROM (SELECT store, report_date,
               first(file_id ORDER BY arrived_at DESC, file_id DESC) AS order_file_id,
               min(arrived_at) AS first_order_at, count(*) AS order_arrivals
        FROM usable_files GROUP BY store, report_date) o
  JOIN (SELECT store, report_date, min(arrived_at) AS first_perf_at
        FROM files WHERE accepted AND kind = 'performance' GROUP BY store, report_date) p
    ON o.store = p.store AND o.report_date = p.report_date
),
usable_raw AS (
  SELECT l.*, c.store, c.report_date, c.has_name, c.status_header, c.qty_header,
         regexp_replace(CASE c.id_header WHEN '상품번호' THEN l.product_no WHEN '상품ID' THEN l.product_code END,
           '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS id_stripped,
         regexp_replace(l.option_info,
           '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS option_stripped,
         regexp_replace(CASE c.qty_header WHEN '수량' THEN l.qty WHEN '결제수량' THEN l.paid_qty WHEN '주문수량' THEN l.order_qty
                                          WHEN '상품수량' THEN l.item_qty WHEN '결제상품수량' THEN l.paid_item_qty END,
           '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS qty_stripped,
         CASE c.status_header WHEN '클레임상태' THEN l.claim_status WHEN '상태' THEN l.status WHEN '주문상태' THEN l.order_status
              WHEN '처리상태' THEN l.proc_status WHEN '배송상태' THEN l.delivery_status WHEN '주문처리상태' THEN l.order_proc_status
              WHEN '결제상태' THEN l.pay_status END AS status_cell
  FROM order_lines l JOIN usable_files c ON c.file_id = l.file_id
),
usable_ids AS (
  SELECT r.*,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           id_stripped, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'),
           '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'),
           '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') AS id_plain
  FROM usable_raw r
),
usable_lines AS (
  SELECT file_id, store, report_date,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(id_stripped, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+') AND TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(id_stripped, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') AS DECIMAL(38, 18)) IS NOT NULL THEN regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(CAST(TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(id_stripped, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') AS DECIMAL(38, 18)) AS VARCHAR), '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') ELSE regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(id_stripped, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') END, '') AS product_id,
         CASE WHEN has_name THEN product_name ELSE coalesce(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(id_stripped, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+') AND TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(id_stripped, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') AS DECIMAL(38, 18)) IS NOT NULL THEN regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(CAST(TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(id_stripped, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') AS DECIMAL(38, 18)) AS VARCHAR), '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') ELSE regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(id_stripped, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') END, '') END AS product_name,
         CASE WHEN option_stripped IS NULL OR lower(option_stripped) IN ('', '단일', '기본옵션', '선택안함', '없음', 'null', 'none') THEN ''
              ELSE option_stripped END AS option,
         coalesce(CASE WHEN regexp_full_match(qty_stripped, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(qty_stripped AS DOUBLE) END, 1.0) AS quantity,
         CASE WHEN status_header IS NULL THEN '정상' ELSE status_cell END AS claim_status,
         coalesce((CASE WHEN status_header IS NULL THEN '정상' ELSE status_cell END) IN ('취소완료', '반품요청', '반품완료', '수거중'), false) AS is_refund,
         order_line_no AS order_line_id,
         order_no, paid_at, qty_header, qty_stripped
  FROM usable_ids
),
usable_lines_r AS (
  SELECT *, CASE WHEN is_refund THEN quantity ELSE 0.0 END AS refund_quantity FROM usable_lines
),
current_lines_r AS (
  SELECT u.* FROM usable_lines_r u JOIN pairing p ON p.order_file_id = u.file_id
),
catalog_stripped AS (
  SELECT row_no, product_name, rep_flag,
         regexp_replace(product_no,
           '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS id_stripped,
         regexp_replace(option_info,
           '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS option_stripped,
         regexp_replace(sale_price,
           '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS price_stripped,
         regexp_replace(margin_rate,
           '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS margin_stripped,
         regexp_replace(seed_unit_cost,
           '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS seed_stripped
  FROM catalog_rows
),
catalog_conformed AS (
  SELECT row_no, product_name, product_no_stripped AS raw_id_stripped,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(product_no_stripped, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+') AND TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(product_no_stripped, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') AS DECIMAL(38, 18)) IS NOT NULL THEN regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(CAST(TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(product_no_stripped, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') AS DECIMAL(38, 18)) AS VARCHAR), '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') ELSE regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(product_no_stripped, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') END, '') AS product_id,
         CASE WHEN option_stripped IS NULL OR lower(option_stripped) IN ('', '단일', '기본옵션', '선택안함', '없음', 'null', 'none') THEN ''
              ELSE option_stripped END AS option,
         CASE WHEN regexp_full_match(price_stripped, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(price_stripped AS DOUBLE) END AS unit_price,
         CASE WHEN regexp_full_match(margin_stripped, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(margin_stripped AS DOUBLE) END AS margin_rate,
         CASE WHEN regexp_full_match(seed_stripped, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(seed_stripped AS DOUBLE) END AS seed_unit_cost,
         coalesce(upper(rep_flag) IN ('O', 'Y', 'TRUE'), false) AS is_rep
  FROM (SELECT *, id_stripped AS product_no_stripped FROM catalog_stripped)
),
catalog AS (
  SELECT product_id, option, product_name, unit_price, margin_rate, seed_unit_cost, is_rep, row_no
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, option ORDER BY row_no) AS rn FROM catalog_conformed)
  WHERE rn = 1
),
rep_prices AS (
  SELECT product_id, coalesce(unit_price, 0.0) AS rep_price, row_no AS rep_row_no
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY row_no DESC) AS rn
        FROM catalog_conformed WHERE is_rep)
  WHERE rn = 1
),
rule_parsed AS (
  SELECT entry_id, rule_file, seq, CASE WHEN json_valid(entry_json) THEN entry_json END AS j,
         json_valid(entry_json) AS is_json,
         CASE WHEN rule_file = 'rewards' THEN '$.reward' WHEN rule_file = 'purchases' THEN '$.purchase_count' END AS value_path
  FROM rule_entries
),
rule_fields AS (
  SELECT r.*,
         CASE WHEN is_json THEN json_type(j) END AS root_type,
         CASE WHEN is_json AND json_type(j) = 'OBJECT' THEN json_extract(j, '$.start_date') IS NOT NULL END AS has_start,
         CASE WHEN is_json AND json_type(j) = 'OBJECT' THEN json_extract(j, '$.end_date') IS NOT NULL END AS has_end,
         CASE WHEN is_json AND json_type(j) = 'OBJECT' THEN json_extract(j, '$.product_id') IS NOT NULL END AS has_product,
         CASE WHEN is_json AND json_type(j) = 'OBJECT' AND value_path IS NOT NULL THEN json_extract(j, value_path) IS NOT NULL END AS has_value,
         CASE WHEN is_json AND json_type(j) = 'OBJECT' THEN json_type(j, '$.start_date') END AS start_type,
         CASE WHEN is_json AND json_type(j) = 'OBJECT' THEN json_type(j, '$.end_date') END AS end_type,
         CASE WHEN is_json AND json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.start_date') END AS start_text,
         CASE WHEN is_json AND json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.end_date') END AS end_text,
         CASE WHEN is_json AND json_type(j) = 'OBJECT' AND value_path IS NOT NULL THEN json_type(j, value_path) END AS value_type,
         CASE WHEN is_json AND json_type(j) = 'OBJECT' AND value_path IS NOT NULL THEN json_extract_string(j, value_path) END AS value_text,
         CASE WHEN is_json AND json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.product_id') END AS product_text
  FROM rule_parsed r
),
rule_typed AS (
  SELECT f.*,
         CASE WHEN start_type = 'VARCHAR' AND regexp_full_match(start_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(start_text AS DATE) END AS start_date,
         CASE WHEN end_type = 'VARCHAR' AND regexp_full_match(end_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(end_text AS DATE) END AS end_date,
         CASE WHEN value_type = 'BOOLEAN' THEN CASE WHEN value_text = 'true' THEN 1 ELSE 0 END
              WHEN value_type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND TRY_CAST(value_text AS DOUBLE) >= 0
                   AND TRY_CAST(value_text AS DOUBLE) < 9.2e18
                THEN CAST(floor(TRY_CAST(value_text AS DECIMAL(38, 18))) AS BIGINT) END AS value_long,
         regexp_replace(product_text,
           '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS product_stripped
  FROM rule_fields f
),
rule_checked AS (
  SELECT t.*,
         CASE WHEN NOT is_json THEN 'not_json'
              WHEN root_type <> 'OBJECT' THEN 'not_object'
              WHEN NOT has_start OR NOT has_end OR NOT has_product OR value_path IS NULL OR NOT has_value THEN 'missing_key'
              WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
              WHEN value_long IS NULL THEN 'bad_value' END AS reject_reason,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           product_stripped, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'),
           '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'),
           '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') AS product_plain
  FROM rule_typed t
),
rules AS (
  SELECT rule_file, seq, entry_id,
         coalesce(CASE WHEN regexp_full_match(product_plain, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+')
                        AND TRY_CAST(product_plain AS DECIMAL(38, 18)) IS NOT NULL
                       THEN regexp_replace(regexp_replace(CAST(TRY_CAST(product_plain AS DECIMAL(38, 18)) AS VARCHAR),
                              '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1')
                       ELSE product_plain END, '') AS product_id,
         start_date, end_date, value_long AS value
  FROM rule_checked WHERE reject_reason IS NULL
),
summary AS (
  SELECT store, report_date, product_id, product_name, option,
         CAST(sum(CAST(quantity AS DECIMAL(38, 6))) AS DOUBLE) AS quantity,
         CAST(sum(CAST(refund_quantity AS DECIMAL(38, 6))) AS DOUBLE) AS refund_quantity
  FROM current_lines_r WHERE product_name IS NOT NULL
  GROUP BY store, report_date, product_id, product_name, option
),
matched AS (
  SELECT s.*,
         e.unit_price AS e_unit_price, e.margin_rate AS e_margin_rate, e.seed_unit_cost AS e_seed_unit_cost, e.is_rep AS e_is_rep,
         a.unit_price AS a_unit_price, a.margin_rate AS a_margin_rate, a.seed_unit_cost AS a_seed_unit_cost, a.is_rep AS a_is_rep
  FROM summary s
  LEFT JOIN catalog e ON e.product_id = s.product_id AND e.option = s.option
  LEFT JOIN (SELECT * FROM catalog WHERE option = '') a ON a.product_id = s.product_id
),
decisions AS (
  SELECT store, report_date, count(*) AS rows, count(e_margin_rate) AS exact_matched, count(a_margin_rate) AS alt_matched,
         count(e_margin_rate) = 0 AND count(a_margin_rate) > 0 AS fallback_used
  FROM matched GROUP BY store, report_date
),
priced AS (
  SELECT m.store, m.report_date, m.product_id, m.product_name, m.option, m.quantity, m.refund_quantity,
         (CASE WHEN d.fallback_used THEN m.a_margin_rate ELSE m.e_margin_rate END) IS NOT NULL AS priced,
         coalesce(CASE WHEN d.fallback_used THEN m.a_unit_price ELSE m.e_unit_price END, 0.0) AS unit_price,
         coalesce(CASE WHEN d.fallback_used THEN m.a_margin_rate ELSE m.e_margin_rate END, 0.0) AS margin_rate,
         coalesce(CASE WHEN d.fallback_used THEN m.a_seed_unit_cost ELSE m.e_seed_unit_cost END, 0.0) AS seed_unit_cost,
         coalesce(CASE WHEN d.fallback_used THEN m.a_is_rep ELSE m.e_is_rep END, false) AS is_rep
  FROM matched m JOIN decisions d ON d.store = m.store AND d.report_date = m.report_date
),
rule_values AS (
  SELECT k.product_id, k.report_date,
         coalesce(min_by(r.value, r.seq) FILTER (WHERE r.rule_file = 'rewards'), 0) AS reward,
         coalesce(min_by(r.value, r.seq) FILTER (WHERE r.rule_file = 'purchases'), 0) AS seed_count
  FROM (SELECT DISTINCT product_id, report_date FROM summary) k
  LEFT JOIN rules r ON r.product_id = k.product_id AND k.report_date BETWEEN r.start_date AND r.end_date
  GROUP BY k.product_id, k.report_date
),
line_refunds AS (
  SELECT store, report_date, product_id, option, order_line_id, bool_or(is_refund) AS refunded
  FROM current_lines_r WHERE order_line_id IS NOT NULL
  GROUP BY store, report_date, product_id, option, order_line_id
),
counts AS (
  SELECT store, report_date, product_id, option, count(*) AS order_count,
         CAST(count(*) FILTER (WHERE refunded) AS BIGINT) AS refund_count
  FROM line_refunds GROUP BY store, report_date, product_id, option
),
report_inputs AS (
  SELECT p.*,
         coalesce(rp.rep_price, 0.0) AS seed_unit_price,
         CASE WHEN p.is_rep THEN coalesce(rv.reward, 0) ELSE 0 END::BIGINT AS reward,
         CASE WHEN p.is_rep THEN coalesce(rv.seed_count, 0) ELSE 0 END::BIGINT AS seed_count,
         coalesce(c.order_count, 0)::BIGINT AS order_count,
         coalesce(c.refund_count, 0)::BIGINT AS refund_count
  FROM priced p
  LEFT JOIN rep_prices rp ON rp.product_id = p.product_id
  LEFT JOIN rule_values rv ON rv.product_id = p.product_id AND rv.report_date = p.report_date
  LEFT JOIN counts c ON c.store = p.store AND c.report_date = p.report_date AND c.product_id = p.product_id AND c.option = p.option
),
report_a AS (
  SELECT *, quantity * unit_price AS gross_amount, refund_quantity * unit_price AS refund_amount FROM report_inputs
),
report_b AS (
  SELECT *, gross_amount - refund_amount AS revenue FROM report_a
),
report_c AS (
  SELECT *, seed_unit_price * seed_count AS seed_amount, seed_unit_cost * seed_count AS seed_cost FROM report_b
),
report_d AS (
  SELECT *, revenue - seed_amount AS net_revenue FROM report_c
),
report_e AS (
  SELECT *, net_revenue * margin_rate AS sales_margin,
         CASE WHEN net_revenue IS NULL OR isnan(net_revenue) OR net_revenue = 0 THEN 0.0
              ELSE (reward + seed_cost) / net_revenue END AS ad_rate
  FROM report_d
),
store_report AS (
  SELECT store, report_date, product_id, product_name, option, quantity, refund_quantity, seed_count,
         gross_amount, refund_amount, unit_price,
         round_even((margin_rate * 100) * 10, 0) / 10 + 0.0 AS margin_pct,
         round_even((ad_rate * 100) * 10, 0) / 10 + 0.0 AS ad_pct,
         round_even(((margin_rate - ad_rate) * 100) * 10, 0) / 10 + 0.0 AS profit_pct,
         seed_amount, seed_cost, seed_unit_price, seed_unit_cost, net_revenue, revenue, sales_margin,
         sales_margin - seed_cost - reward AS net_profit, reward, order_count, refund_count,
         priced
  FROM report_e
)
