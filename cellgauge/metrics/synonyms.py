"""Japanese synonyms that analysts use for the network model's tables, dimensions and metrics."""

# Keyed by table name.
TABLE_SYNONYMS = {
    "network_quality": (
        "通信品質",
        "ネットワーク品質",
        "品質データ",
        "通信データ",
        "NW品質",
        "通信速度データ",
        "KPI",
    ),
    "equipment_status": (
        "設備",
        "設備状況",
        "設備データ",
        "基地局",
        "キャパシティ",
        "設備キャパシティ",
        "負荷",
    ),
    "weather": (
        "気象",
        "天気",
        "気象データ",
        "天気データ",
        "気温",
        "降水量",
        "天候",
        "気象庁",
        "気象情報",
    ),
}

# Keyed by table name, then by dimension name.
DIMENSION_SYNONYMS = {
    "network_quality": {
        "area_id": ("エリアID", "エリアコード", "基地局エリア", "エリア識別子"),
        "area_name": ("エリア名", "エリア", "地域名", "地区名", "基地局エリア名"),
        "region_name": ("地方", "地方名", "リージョン", "地域"),
        "measure_date": ("計測日", "測定日", "日付", "対象日"),
        "measure_year": ("計測年", "年", "対象年"),
        "measure_month": ("計測月", "月", "対象月"),
    },
    "equipment_status": {
        "area_id": ("エリアID", "エリアコード"),
        "area_name": ("エリア名", "エリア"),
        "region_name": ("地方", "地方名"),
        "snapshot_date": ("スナップショット日", "基準日", "設備確認日"),
        "equipment_status": (
            "設備ステータス",
            "設備状態",
            "設備区分",
            "ステータス",
            "負荷状態",
        ),
    },
    "weather": {
        "weather_date": ("観測日", "気象日", "天気の日付", "気象観測日"),
        "weather_year": ("観測年", "気象年"),
        "weather_month": ("観測月", "気象月"),
    },
}

# Keyed by metric name.
METRIC_SYNONYMS = {
    "avg_download_speed": (
        "平均ダウンロード速度",
        "平均下り速度",
        "下り平均",
        "平均通信速度",
    ),
    "avg_upload_speed": ("平均アップロード速度", "平均上り速度", "上り平均"),
    "avg_latency": ("平均遅延", "平均レイテンシ", "レイテンシ平均"),
    "avg_connection_success": ("平均接続成功率", "接続成功率平均", "接続率"),
    "avg_call_drop": ("平均切断率", "切断率平均", "通話切断率"),
    "avg_packet_loss": ("平均パケットロス率", "パケロス平均", "ロス率"),
    "total_traffic": (
        "総トラフィック",
        "合計トラフィック",
        "トラフィック合計",
        "総通信量",
    ),
    "avg_daily_traffic": (
        "日平均トラフィック",
        "日次平均トラフィック",
        "平均日次通信量",
    ),
    "total_base_stations": ("総基地局数", "合計基地局数", "基地局数合計"),
    "total_capacity": ("総容量", "合計容量", "最大容量合計"),
    "avg_load": ("平均負荷率", "負荷率平均", "平均設備負荷"),
    "period_avg_temperature": ("平均気温", "気温平均", "平均温度"),
    "period_max_temperature": ("最高気温", "最高温度", "期間最高気温"),
    "period_min_temperature": ("最低気温", "最低温度", "期間最低気温"),
    "period_avg_rainfall": ("平均降水量", "降水量平均"),
    "period_avg_humidity": ("平均湿度", "湿度平均"),
    "period_avg_sunlight": ("平均日照時間", "日照時間平均"),
    "period_total_snowfall": ("総降雪量", "合計降雪量", "累積降雪量"),
    "period_avg_wind_speed": ("平均風速", "風速平均"),
}
