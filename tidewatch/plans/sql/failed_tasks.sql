-- Job-manager messages of tasks that switched from running to failed.
{{failed_tasks}}
