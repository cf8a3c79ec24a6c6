"""Fixed Spark schemas of the archive tables; nothing is inferred from data."""

TRIP = ("struct<trip_id:string,route_id:string,start_date:string,start_time:string,direction_id:int,"
        "schedule_relationship:int,ext:struct<train_id:string,is_assigned:boolean,direction:int>>")
VEHICLE = "struct<id:string,label:string,license_plate:string>"
EVENT = "struct<time:bigint,delay:int,uncertainty:int>"
STU = (f"struct<stop_id:string,stop_sequence:int,arrival:{EVENT},departure:{EVENT},schedule_relationship:int,"
       "ext:struct<scheduled_track:string,actual_track:string>>")
TEXT = "struct<translation:array<struct<text:string,language:string>>>"
TRIP_UPDATE = f"struct<trip:{TRIP},vehicle:{VEHICLE},stop_time_update:array<{STU}>,timestamp:bigint,delay:int>"
VEHICLE_POSITION = (f"struct<trip:{TRIP},vehicle:{VEHICLE},stop_id:string,current_stop_sequence:int,"
                    "current_status:int,timestamp:bigint,position:struct<latitude:float,longitude:float>>")
ALERT = (f"struct<informed_entity:array<struct<trip:{TRIP},route_id:string,stop_id:string>>,header_text:{TEXT},"
         f"description_text:{TEXT},url:{TEXT},cause:int,effect:int,active_period:array<struct<start:bigint,end:bigint>>>")
ENTITY_FIELDS = (f"id:string,is_deleted:boolean,trip_update:{TRIP_UPDATE},vehicle:{VEHICLE_POSITION},"
                 f"alert:{ALERT}")
ENTITY = f"struct<{ENTITY_FIELDS}>"
HEADER_EXT = "struct<version:string,periods:array<struct<route_id:string,period:struct<start:bigint,end:bigint>>>>"

SNAPSHOTS = ("snapshot_id bigint, feed_name string, gtfs_realtime_version string, incrementality int, "
             f"feed_ts bigint, received_at timestamp, ext {HEADER_EXT}")
ENTITIES = ("snapshot_id bigint, feed_name string, entity_pos int, id string, is_deleted boolean, "
            f"trip_update {TRIP_UPDATE}, vehicle {VEHICLE_POSITION}, alert {ALERT}")
PAYLOADS = "snapshot_id bigint, feed_name string, received_at timestamp, file_name string, payload binary"
HISTORY = ("trip_id string, start_date date, stop_id string, observed_ts bigint, arrival_time bigint, "
           "arrival_delay int, departure_time bigint, departure_delay int")

FETCHES = ("fetch_id bigint, schedule_feed_name string, fetched_at timestamp, http_status int, "
           "content_sha256 string, size_bytes bigint")
AGENCY = "schedule_digest string, agency_id string, agency_name string, agency_timezone string, agency_url string"
ROUTES = ("schedule_digest string, route_id string, agency_id string, route_short_name string, "
          "route_long_name string, route_type int, route_color string")
CALENDAR = ("schedule_digest string, service_id string, monday int, tuesday int, wednesday int, thursday int, "
            "friday int, saturday int, sunday int, start_date string, end_date string")
CALENDAR_DATES = "schedule_digest string, service_id string, date string, exception_type int"
TRIPS = ("schedule_digest string, trip_id string, route_id string, service_id string, direction_id int, "
         "shape_id string, trip_headsign string")
STOP_TIMES = ("schedule_digest string, trip_id string, arrival_time string, departure_time string, "
              "stop_id string, stop_sequence int")
FREQUENCIES = "schedule_digest string, trip_id string, start_time string, end_time string, headway_secs int"

TABLES = {
    "timetable_fetches": FETCHES, "timetable_agency": AGENCY, "timetable_routes": ROUTES,
    "timetable_calendar": CALENDAR, "timetable_calendar_dates": CALENDAR_DATES, "timetable_trips": TRIPS,
    "timetable_stop_times": STOP_TIMES, "timetable_frequencies": FREQUENCIES,
    "feed_snapshots": SNAPSHOTS, "feed_entities": ENTITIES, "feed_payloads": PAYLOADS, "stop_history": HISTORY,
}
