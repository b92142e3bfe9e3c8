SELECT archive, event_tag, white, black, result FROM classified
