"""Signal names and the declared schemas of the input tables."""

from collections.abc import Iterable

# Signals of the disperser's control system, in dump order (_m measured, _s set point).
DCS_SIGNALS = (
    "dc_out_s",
    "dc_out_m",
    "wp_in_m",
    "wp_in_s",
    "wp_spd_m",
    "wp_spd_s",
    "wp_load_t",
    "wp_load_b",
    "hs_stm",
    "disp_dil_m",
    "disp_dil_s",
    "disp_dil",
    "disp_pwr_m",
    "disp_pwr_s",
    "disp_gap",
    "hs_tmpt_m",
    "hs_tmpt_s",
    "dc1_lev",
    "disp_vib",
    "dc2_lev",
    "disp_eng",
    "hs_tmpt_o",
    "pulp_tmpt_m",
)

# Historian signals of the de-inking line.
LINE_SIGNALS = (
    "power_m",
    "cons_m",
    "cons_s",
    "flow_m",
    "flow_s",
    "dil_m",
    "dil_s",
    "level1_m",
    "level2_m",
    "speed_m",
    "speed_s",
    "valve_o",
    "gap_m",
    "energy_m",
    "temp_m",
    "temp_s",
    "vib_m",
)

# Maps each line signal to its historian tag.
LINE_TAGS = {
    "power_m": "HX_YK300_V",
    "cons_m": "HX_D9:YK307.PV",
    "cons_s": "HX_D9:YK314.PV",
    "flow_m": "HX_YK321_V",
    "flow_s": "HX_D9:YK328.PV",
    "dil_m": "HX_D9:YK335.PV",
    "dil_s": "HX_YK342_V",
    "level1_m": "HX_D9:YK349.PV",
    "level2_m": "HX_D9:YK356.PV",
    "speed_m": "HX_YK363_V",
    "speed_s": "HX_D9:YK370.PV",
    "valve_o": "HX_D9:YK377.PV",
    "gap_m": "HX_YK384_V",
    "energy_m": "HX_D9:YK391.PV",
    "temp_m": "HX_D9:YK398.PV",
    "temp_s": "HX_YK405_V",
    "vib_m": "HX_D9:YK412.PV",
}

# Fields common to all refiners: motor power, current, controller readings, consistency and flow.
REFINER_FIELDS = (
    "kw1",
    "kw2",
    "am1",
    "am2",
    "kw_ht1",
    "kw_ht2",
    "con",
    "flow_m",
    "flow_s",
)

# Value columns of the manually entered wire-press sheet.
PRESS_FIELDS = (
    "in_conce_s",
    "in_conce_m",
    "in_conce_r",
    "in_charge_s",
    "in_charge_m",
    "drive_rl",
    "out_conce_r",
    "steam_sampling",
    "speed",
)

# Fields of a three-phase power-meter report.
METER_FIELDS = (
    "active_power",
    "reactive_power",
    "a_voltage",
    "b_voltage",
    "c_voltage",
    "a_current",
    "b_current",
    "c_current",
    "a_phase_angle",
    "b_phase_angle",
    "c_phase_angle",
    "a_power_factor",
    "b_power_factor",
    "c_power_factor",
    "a_active_power",
    "b_active_power",
    "c_active_power",
    "a_reactive_power",
    "b_reactive_power",
    "c_reactive_power",
    "total_active_power",
    "total_reactive_power",
)

# Status codes that the historian writes in place of missing values.
STATUS_CODES = (
    "Shutdown",
    "Calc Failed",
    "Bad Input",
    "Out of Serv",
    "I/O Timeout",
    "Pt Created",
    "Bad Output",
    "Intf Shut",
    "Not Connect",
    "Scan Timeout",
    "Configure",
    "No Data",
)


def columns_ddl(names: Iterable[str], data_type: str = "double") -> str:
    """Build a DDL string for columns of the same data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


_FILE_LINES_SCHEMA = "folder string, file_name string, line_no bigint, line_text string"

TABLE_SCHEMAS = {
    # One raw tag value per row, as a string. A higher id is a later write; rows with the same id are duplicates.
    "tag_readings": (
        "reading_id bigint, mill_id bigint, feed string, ts timestamp, tag_id string, tag_value string, "
        "arrived_at timestamp"
    ),
    # Maps raw tags to fields per machine, for all mills. If two tags map to one field, the lower id takes precedence.
    "tag_dictionary": "entry_id bigint, machine string, raw_tag string, field_name string",
    # Wide rows from the disperser's control system. row_id is unique and orders rows within and across dumps.
    "dcs_dump": f"row_id bigint, mill_id bigint, ts timestamp, arrived_at timestamp, {columns_ddl(DCS_SIGNALS)}",
    # The de-inking line's signals and its production in kg/min, each with one row per mill and timestamp.
    "line_points": f"mill_id bigint, ts timestamp, {columns_ddl(LINE_SIGNALS)}",
    "production_points": "mill_id bigint, ts timestamp, production double",
    # Partial updates to the refiners' 15-second series. A higher id is a later write; null leaves a field unchanged.
    "refiner_points": f"write_id bigint, mill_id bigint, refiner string, ts timestamp, {columns_ddl(REFINER_FIELDS)}",
    # Text files preloaded as one row per line, with zero-based line numbers.
    "historian_files": f"mill_id bigint, {_FILE_LINES_SCHEMA}",
    "log_files": f"mill_id bigint, {_FILE_LINES_SCHEMA}",
    "bulk_files": _FILE_LINES_SCHEMA,
    "press_files": "mill_id bigint, file_name string, line_no bigint, line_text string",
    # Workbook files as binary content, one row per file.
    "historian_workbooks": "mill_id bigint, file_name string, content binary",
    # Inclusive line range to load from each wire-press file. At most one row per file.
    "press_ranges": "mill_id bigint, file_name string, first_line bigint, last_line bigint",
    # The raw, manually entered wire-press sample sheet. row_id is unique and defines the row order.
    "press_sheet": f"row_id bigint, mill_id bigint, sample_time string, {columns_ddl(PRESS_FIELDS, 'string')}, remark string",
    # All messages received from the power gateways. Ids are unique, and a higher id is a later delivery.
    "bus_messages": "message_id bigint, received_at timestamp, topic string, payload string",
    # Power-meter reports. A higher id is a later report; rows with the same id are duplicates.
    "meter_reports": (
        f"report_id bigint, meter_id bigint, equip string, factory string, received_at timestamp, {columns_ddl(METER_FIELDS)}"
    ),
}
