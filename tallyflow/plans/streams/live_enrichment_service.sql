-- While nothing is being written to the topics, the service publishes what the event stream does.
SELECT * FROM turnover_event_stream
