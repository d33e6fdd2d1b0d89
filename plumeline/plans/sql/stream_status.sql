-- uses: sensor_status
