SELECT archive, event_tag, white, black, result, utc_date, utc_time, white_elo,
       black_elo, eco, opening, time_control, termination FROM classified WHERE complete
