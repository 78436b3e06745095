"""Column names, field order and export headers of every source."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Layout:
    """Schema definition for a source.

    Attributes:
        name: the table name.
        columns: short column names; for a probe feed, in the order of the fields on a line.
        headers: CSV headers by column name, where the header differs from the short name.
        optional: columns that the batch reports do not require.
        types: data types of the non-string columns.
    """

    name: str
    columns: tuple[str, ...]
    headers: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    types: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {self.types.get(name, 'string')}" for name in self.columns
        )


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# Probe feeds: headerless tab-separated files, with the fields in the order the probes write them.
MEASUREMENTS = Layout(
    "mro_locate",
    _split_names(
        """s_cell_id xdr_imsi mr_type s_rsrp s_rsrq orig_lon orig_lat longitude latitude planid
        ds hs city"""
    ),
)
SIGNALLING = Layout(
    "xdr_s1_mme",
    _split_names(
        """seci imsi msisdn imei procedure_type ue_s1release_time ue_s1release_cause
        orig_lon orig_lat longitude latitude ds hs city"""
    ),
)
HTTP = Layout(
    "xdr_s1u_http",
    _split_names(
        """starttime endtime imsi msisdn imei tac eci app_type app_subtype app_status l4_protocal
        data_ul data_dl tcp_synack_latency tcp_ack_latency tcp_conn_flag first_req_delay
        first_req_resp_delay first_packet_latency last_content_latency http_status host uri
        user_agent content_type relocateionuri orig_lon orig_lat longitude latitude planid
        ds hs city"""
    ),
)
FEEDS = {"mr": MEASUREMENTS, "mme": SIGNALLING, "http": HTTP}

# Exports: UTF-8 CSV, with the headers the network management and billing systems write.
GSM_COUNTERS = Layout(
    "gsm_counters",
    _split_names("lac ci period_start sd sd_all tch tch_all"),
    headers={
        "sd": "sd占用次数",
        "sd_all": "sd请求",
        "tch": "tch占用次数",
        "tch_all": "tch请求",
    },
    optional=("period_start",),
)
WCDMA_COUNTERS = Layout(
    "wcdma_counters",
    _split_names(
        "rnc_id wbts_id period_start rrc rrc_all ps_rab ps_rab_all cs_rab cs_rab_all"
    ),
    headers={
        "rrc": "rrc成功次数",
        "rrc_all": "rrc尝试次数",
        "ps_rab": "ps域rab成功次数",
        "ps_rab_all": "ps域rab尝试次数",
        "cs_rab": "cs域rab成功次数",
        "cs_rab_all": "cs域rab尝试次数",
    },
    optional=("period_start",),
)
LTE_COUNTERS = Layout(
    "lte_counters",
    _split_names(
        """lncel_enb_id lncel_lcr_id period_start rrc_succ rrc_att erab_succ erab_att
        csfb_redir_cr_att csfb_psho_utran_att ue_ctx_setup_att_csfb ue_ctx_mod_att_csfb
        up up_all down down_all"""
    ),
    headers={
        "up": "上行丢包数",
        "up_all": "上行PDCP包总数",
        "down": "下行丢包数",
        "down_all": "下行PDCP包总数",
    },
    optional=("period_start",),
)
SITES = Layout(
    "cfg_siteinfo",
    _split_names("eci cell_name city sitetype scenario longitude latitude"),
    optional=_split_names("cell_name city longitude latitude"),
)
CONTRACTS = Layout(
    "subscriber_contracts",
    _split_names(
        """msisdn payment_day starts birthday duration gender package_name c_t contract_start
        contract_end contract_name terminal_brand on_net"""
    ),
    headers={
        "msisdn": "设备号码",
        "payment_day": "账期日期",
        "starts": "客户星级",
        "birthday": "客户出生日期",
        "duration": "在网时长",
        "gender": "客户性别",
        "package_name": "套餐名称",
        "c_t": "协议类型",
        "contract_start": "协议生效时间",
        "contract_end": "协议失效时间",
        "contract_name": "协议名字",
        "terminal_brand": "终端品牌",
        "on_net": "是否在网",
    },
    optional=_split_names("payment_day contract_name terminal_brand on_net"),
)
BILLING = Layout(
    "monthly_billing",
    _split_names("msisdn payment_day arpu bill_network"),
    headers={
        "msisdn": "电话号码",
        "payment_day": "账期月份",
        "arpu": "当月总收入",
        "bill_network": "业务类型",
    },
    optional=("payment_day",),
)
EXPORTS = (GSM_COUNTERS, WCDMA_COUNTERS, LTE_COUNTERS, CONTRACTS, BILLING, SITES)

SOURCES = (*EXPORTS, *FEEDS.values())

# Tables that exist only as Parquet.
PROBE_LINES = Layout(
    "probe_lines",
    _split_names("file_name line_no feed landed_at raw_line"),
    types={"line_no": "bigint", "landed_at": "timestamp"},
)
ANSWERS = Layout(
    "survey_answers",
    _split_names("response_id msisdn answered_at channel score"),
    types={"response_id": "bigint", "answered_at": "timestamp", "score": "int"},
)
