-- uses: sessions
select * exclude (channel_grouping) from sessions
