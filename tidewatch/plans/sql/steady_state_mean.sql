-- Mean total rate with 8 leading and 9 trailing polls dropped, per run and topic.
{{steady_state_mean}}
